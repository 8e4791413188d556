-- Calendar days without a counting delivery.
SELECT dt FROM cal WHERE dt NOT IN (SELECT dt FROM cur)
