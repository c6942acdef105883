(t.amount::DECIMAL(25, 2) * t.rate)
