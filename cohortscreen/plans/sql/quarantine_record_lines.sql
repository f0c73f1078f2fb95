SELECT source_file, line_no, line, reason FROM {{_intake_classified}} WHERE reason IS NOT NULL
