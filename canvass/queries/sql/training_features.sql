SELECT * EXCLUDE (side) FROM linked_features WHERE side = 'training'
