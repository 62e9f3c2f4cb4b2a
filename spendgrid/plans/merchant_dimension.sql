SELECT name, arg_min(affiliation_type, priority) AS affiliation_type,
           arg_min(merchant_category, priority) AS merchant_category,
           arg_min(sales_channel, priority) AS sales_channel
    FROM merchant_rules WHERE name <> '其他' GROUP BY name
    UNION ALL SELECT '其他', '集團外', '其他', '其他'
