-- Usage-billing registers.
SELECT register_id, register_name, count(*)::BIGINT AS contracts FROM core_contract
WHERE lower(register_name) LIKE '%cashe%' GROUP BY register_id, register_name
