-- uses: src_channels
SELECT landed.*,
       CASE WHEN kept.channel_id IS NULL THEN 'inserted'
            WHEN landed IS DISTINCT FROM kept THEN 'updated' ELSE 'unchanged' END AS outcome
FROM src_channels AS landed LEFT JOIN channels AS kept ON kept.channel_id = landed.channel_id
UNION ALL
SELECT *, 'unchanged' FROM channels ANTI JOIN src_channels USING (channel_id)
