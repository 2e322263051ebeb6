-- Each line with the separator that closes its block; null in a file's tail.
SELECT *, line = repeat('-', 14) || '+' || repeat('-', 59) AS closes,
       min(CASE WHEN closes THEN line_no END)
           OVER (PARTITION BY file_id ORDER BY line_no DESC) AS close_line
FROM listing_lines
