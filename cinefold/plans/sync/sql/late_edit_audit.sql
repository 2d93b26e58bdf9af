-- uses: all_edits
SELECT source, edit_id, edited_at,
       max(edited_at) OVER (ORDER BY epoch_us(committed_at) // 10000000
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
       epoch_us(watermark) - epoch_us(edited_at) AS behind_micros
FROM all_edits
QUALIFY edited_at <= watermark
