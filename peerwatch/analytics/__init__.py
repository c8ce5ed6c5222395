"""Analytics beyond the scorecard: trends, bursts, payment sequences, baselines and sketches."""
