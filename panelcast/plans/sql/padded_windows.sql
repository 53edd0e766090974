SELECT store, dept, origin, ([0::DOUBLE FOR place IN range(52)] || seen)[-52:] AS inputs,
    [(place >= 52 - len(seen))::INTEGER FOR place IN range(52)] AS input_mask, targets
FROM ${window_origins}
