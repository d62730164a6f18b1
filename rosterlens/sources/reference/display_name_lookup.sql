-- Lower-casing uses the full Unicode mapping (dotted I, final sigma).
SELECT display_name, regexp_replace(lower(replace(display_name, 'İ', 'i' || chr(775))), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS name_key, is_superuser, is_deleted, user_id
FROM users
