-- uses: match_results
SELECT * FROM match_results WHERE winner NOT IN ('', 'None')
