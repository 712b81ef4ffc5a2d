-- Fragment: the number in `field`.
CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(field AS DOUBLE))
     THEN try_cast(field AS DOUBLE) END
