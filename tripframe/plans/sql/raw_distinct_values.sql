-- Distinct pairs of the two export-artefact columns.
SELECT DISTINCT vehicle_images, c20 FROM raw_bookings
