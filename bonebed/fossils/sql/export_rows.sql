SELECT file_no, record_no, dataset, map_from_entries(list((column_name, cell))) AS cells
FROM export_cells GROUP BY ALL
