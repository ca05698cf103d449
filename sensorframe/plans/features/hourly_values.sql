-- One row per machine, hour and measure that has a mean.
-- uses: hourly_means
SELECT * FROM hourly_means
UNPIVOT (avg_value FOR measure IN (avg_temp AS 'temp', avg_psi AS 'psi', avg_rpm AS 'rpm', avg_vib AS 'vib'))
