SELECT sheet.*, td_amount + pd_amount AS disability_amount FROM reserving_tool sheet
