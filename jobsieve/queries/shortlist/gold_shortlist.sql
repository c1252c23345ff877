SELECT * EXCLUDE (outcome) FROM ${refresh_layers} WHERE outcome = 'gold'
