SELECT * FROM yellow_trips
ORDER BY vendor_id NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, ratecode_id NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, pu_location_id NULLS FIRST, do_location_id NULLS FIRST,
         payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
         tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
         total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, source_file NULLS FIRST
LIMIT 5
