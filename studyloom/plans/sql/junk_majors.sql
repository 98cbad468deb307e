-- Answers that learners type to get past the question about their major.
SELECT unnest([
    'NA', 'N A', 'NIL', 'NOT', 'NONE', 'NO', 'NOU', 'NTG', 'XYZ', 'JOB', 'HII', 'HEY', 'NULL'
]) AS answer
