-- uses: outcomes
SELECT label, count(*) AS n FROM outcomes WHERE horizon = 1 GROUP BY label
