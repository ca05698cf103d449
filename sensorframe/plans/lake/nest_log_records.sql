-- uses: nest_log_record
SELECT timestamp AS timestamp_text, equipment_id, {firmware: 'v2.1.4', protocol: 'OPC-UA'} AS metadata, metrics
FROM nest_log_record
