SELECT if(COLUMNS(*) IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, COLUMNS(*)) AS "\0"
FROM routes
