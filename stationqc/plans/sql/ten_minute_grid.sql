-- uses: numbered_grid
SELECT * EXCLUDE (slot) FROM numbered_grid
