-- Two-decimal score text of every shortlisted car.
SELECT url, score, format('{:,.2f}', score) AS score_text FROM scored
