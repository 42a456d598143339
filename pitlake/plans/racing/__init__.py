"""The motor-racing lakehouse: raw bronze data, validated silver tables, a gold star schema and its reports."""
