SELECT * FROM raw_opportunities WHERE regexp_matches(COLUMNS(* EXCLUDE (opportunity_code)), '[^ ]')
