SELECT DISTINCT uid AS distinct_id, showid AS show_id FROM attendance WHERE uid <> ''
