-- Position of every shortlisted car in the score order.
SELECT no, url, score FROM numbered
