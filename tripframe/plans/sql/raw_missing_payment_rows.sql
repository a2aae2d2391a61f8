-- Raw lines whose payment method is NULL or the empty text.
SELECT * FROM raw_bookings WHERE payment_method IS NULL OR payment_method = ''
