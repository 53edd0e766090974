SELECT store, dept, origin, seen[-52:] AS inputs, targets FROM ${window_origins} WHERE len(seen) >= 52
