SELECT 'rows_2010' AS metric, count(*) FILTER (WHERE source_file = '2010.csv.gz') AS observation_count FROM observations
UNION ALL SELECT 'rows_2017', count(*) FILTER (WHERE source_file = '2017.csv.gz') FROM observations
UNION ALL SELECT 'rows_2010_2015', count(*) FILTER (WHERE source_file IN ('2010.csv.gz', '2011.csv.gz', '2012.csv.gz', '2013.csv.gz', '2014.csv.gz', '2015.csv.gz')) FROM observations
UNION ALL SELECT 'rows_all', count(*) FROM observations
