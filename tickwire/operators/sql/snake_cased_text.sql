-- An expression: the column `text` with each of its dot-separated segments in snake case.
lower(regexp_replace(regexp_replace(regexp_replace(text,
    '([^\p{Lu}.])(\p{Lu})', '\1_\2', 'g'),
    '(\p{Lu})(\p{Lu}[\p{Ll}\p{Lt}\p{Lm}\p{Lo}])', '\1_\2', 'g'),
    '[ _-]+', '_', 'g'))
