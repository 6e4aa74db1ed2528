-- Every product of an M entry with a matching N entry.
SELECT m.i, n.j, m.v * n.v AS v
FROM matrix_entries m JOIN matrix_entries n ON m.j = n.i
WHERE m.matrix = 'M' AND n.matrix = 'N' AND m.v IS NOT NULL AND n.v IS NOT NULL
