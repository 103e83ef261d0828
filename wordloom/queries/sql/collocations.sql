SELECT first_word, second_word, n_pairs,
       n_pairs * sum(n_pairs) OVER ()
           / (sum(n_pairs) OVER (PARTITION BY first_word)
              * sum(n_pairs) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY n_pairs >= 5
