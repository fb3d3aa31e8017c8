-- The values that each parameter of each method and event takes, over the calls and logs that decode as a whole.
-- test: unique(catalogue, fragment_id, abi_hash, position)
WITH methods AS (
    SELECT method_id AS fragment_id, sha2(abi, 256) AS abi_hash, prepare_abi(abi) AS prepared
    FROM (SELECT DISTINCT method_id, abi FROM {method_fragments})
), events AS (
    SELECT event_id AS fragment_id, sha2(abi, 256) AS abi_hash, prepare_abi(abi) AS prepared
    FROM (SELECT DISTINCT event_id, abi FROM {event_fragments})
), calls AS (
    SELECT call_selector(input) AS fragment_id, input
    FROM (SELECT DISTINCT trace_hash, block_hash, input FROM {raw_traces})
), logs AS (
    SELECT first_topic(topics) AS fragment_id, data, topics
    FROM (SELECT DISTINCT block_hash, log_index, removed, data, topics FROM {raw_logs})
), parameters AS (
    SELECT 'method' AS catalogue, fragment_id, abi_hash, parameter.*
    FROM calls JOIN methods USING (fragment_id), LATERAL prepared_call_parameters(prepared, input) AS parameter
    UNION ALL
    SELECT 'event', fragment_id, abi_hash, parameter.*
    FROM logs JOIN events USING (fragment_id), LATERAL prepared_event_parameters(prepared, data, topics) AS parameter
), per_value AS (
    -- A use is counted at its first leaf, or at the null that stands for no leaves.
    SELECT catalogue, fragment_id, abi_hash, position, name, type, leaf.text_value, leaf.number_value,
           count_if(coalesce(place, 0) = 0) AS uses, count(place) AS leaves
    FROM parameters LATERAL VIEW OUTER posexplode(leaves) AS place, leaf
    WHERE all_ok
    GROUP BY ALL
)
SELECT catalogue, fragment_id, abi_hash, position, name, type, sum(uses) AS uses, sum(leaves) AS leaves,
       count_if(leaves > 0) AS distinct_values, min(number_value) AS min_number, max(number_value) AS max_number
FROM per_value
GROUP BY ALL
