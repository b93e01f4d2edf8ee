SELECT * FROM service_lines
