SELECT DISTINCT region,
       regexp_replace(regexp_replace(region, '(\S.{0,8}\S|\S+)(?: +|$)', '\1' || chr(10), 'g'),
                      chr(10) || '$', '') AS region_label
FROM dim
