-- uses: dated_queues
SELECT * EXCLUDE (lag) FROM dated_queues WHERE lag = 0
