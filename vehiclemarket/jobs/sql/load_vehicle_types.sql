-- The catalog as stored on first load.
SELECT vin_prefix, year, make, model, trim, ymmt_id FROM vehicle_types
