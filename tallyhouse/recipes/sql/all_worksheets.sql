SELECT * FROM reserving_tool
