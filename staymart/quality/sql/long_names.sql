SELECT src_row, name, email, len(string_split(name, ' '))::INT AS word_count
FROM staging_reservations WHERE word_count > 2
