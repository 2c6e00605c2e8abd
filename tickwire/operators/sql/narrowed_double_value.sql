-- An expression: `double_value` rounded to 32 bits, overflowing to infinity.
coalesce(try_cast(double_value AS FLOAT)::DOUBLE, double_value * 'infinity'::DOUBLE)
