SELECT position_id FROM ${judged_silver} WHERE outcome = 'excluded'
