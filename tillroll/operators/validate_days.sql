-- Gate status of every calendar day of the range.
SELECT dt, row_count, amount_sum, status FROM day_status
