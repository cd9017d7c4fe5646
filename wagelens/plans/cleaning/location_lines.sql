-- uses: card_lines
WITH cities AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS priority
    FROM (SELECT ['南京', '北京', '上海', '广州', '深圳', '杭州', '成都', '武汉', '西安', '苏州', '长沙', '重庆', '合肥'] AS names)
)
SELECT posting_id, line, contains(line, '·') AND contains(split_part(line, '·', 1), name) AS dotted,
    if(dotted, split_part(line, '·', 1), name) AS place
FROM card_lines JOIN cities ON contains(line, name)
WHERE dotted OR NOT regexp_matches(line, '公司|科技|集团|银行|软件|服务|中心|大学|厂|局')
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY line_no DESC, dotted DESC, priority) = 1
