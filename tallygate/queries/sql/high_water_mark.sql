-- uses: stored_mark
FROM stored_mark
