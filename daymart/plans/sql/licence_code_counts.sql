SELECT hvfhs_license_num, COUNT(*) AS rows,
       CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' WHEN 'HV0005' THEN 'Lyft taxi' END AS mapped_to
FROM hail_trips
GROUP BY hvfhs_license_num
