SELECT DISTINCT hvfhs_license_num FROM hail_trips
