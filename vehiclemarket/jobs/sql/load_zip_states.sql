-- The zip list as stored on first load.
SELECT zipcode, state FROM zip_states
