SELECT * FROM hail_trips WHERE hvfhs_license_num = 'HV0003'
