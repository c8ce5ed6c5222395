-- uses: dated_user_peers
SELECT * EXCLUDE (lag) FROM dated_user_peers WHERE lag = 0
