-- uses: equipment_features
SELECT * FROM equipment_features
