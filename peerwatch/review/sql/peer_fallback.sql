-- uses: dated_chosen_peers
SELECT * EXCLUDE (lag) FROM dated_chosen_peers WHERE lag = 0
