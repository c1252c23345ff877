SELECT * EXCLUDE (reasons) FROM ${offer_faults} WHERE reasons = ''
