SELECT file_name, line_no, "timestamp", value FROM sensor_lines
