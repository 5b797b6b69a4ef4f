WITH RECURSIVE types AS (
    SELECT code_id, parent_id FROM claim_codes WHERE kind = 'reserve_type'
),
chains (type_id, ancestor_id, visited) AS (
    SELECT code_id, code_id, [code_id] FROM types
    UNION ALL
    SELECT c.type_id, up.code_id, list_append(c.visited, up.code_id)
    FROM chains c
    JOIN types here ON here.code_id = c.ancestor_id
    JOIN types up ON up.code_id = here.parent_id
    WHERE NOT list_contains(c.visited, up.code_id)
),
roots AS (
    SELECT type_id, ancestor_id AS root_id, (len(visited) - 1)::INTEGER AS depth
    FROM chains
    JOIN types top ON top.code_id = ancestor_id
    WHERE NOT EXISTS (SELECT 1 FROM types up WHERE up.code_id = top.parent_id)
),
amounts AS (
    SELECT ancestor_id,
           coalesce(sum(reserve_amount) FILTER (type_id = ancestor_id), 0) AS own_amount,
           coalesce(sum(reserve_amount), 0) AS subtree_amount
    FROM chains
    LEFT JOIN reserve ON reserve_type_id = type_id
    GROUP BY ancestor_id
)
SELECT ancestor_id AS reserve_type_id, root_id, depth,
       own_amount::DECIMAL(29, 4) AS own_amount, subtree_amount::DECIMAL(29, 4) AS subtree_amount
FROM amounts
LEFT JOIN roots ON type_id = ancestor_id
