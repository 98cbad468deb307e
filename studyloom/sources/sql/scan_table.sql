SELECT * FROM raw_applications
