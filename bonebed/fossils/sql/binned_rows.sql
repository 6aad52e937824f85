SELECT c.*, b::INT AS bin_ma FROM clean_rows c JOIN range(66, 251, 5) bins(b) ON b < mid_ma AND mid_ma <= b + 5
