SELECT store, dept, n_history, context FROM ${scaled_contexts} WHERE cutoff = DATE '2012-01-01'
