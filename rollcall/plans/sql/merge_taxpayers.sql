SELECT * FROM merged_taxpayers
