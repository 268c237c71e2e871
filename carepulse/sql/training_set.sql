-- uses: training_set
SELECT * FROM training_set
