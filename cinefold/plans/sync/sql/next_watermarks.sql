-- uses: sync_watermarks
SELECT source, watermark FROM sync_watermarks
