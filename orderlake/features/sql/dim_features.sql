-- needs: features_all_channels
SELECT * EXCLUDE (canal) FROM features_all_channels WHERE canal = 'tradicional'
