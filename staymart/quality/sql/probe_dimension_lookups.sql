WITH {{dimensions}}
SELECT src_row, market_segment, ms_id, distribution_channel, dc_id, meal, meal_id, customer_type, ct_id,
       agent, agent_id, company, company_id
FROM resolved
