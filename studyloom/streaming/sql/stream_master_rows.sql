-- uses: master_rows
SELECT * FROM master_rows
