SELECT 'actions' AS table_name, 'user_id' AS column_name, CAST(min(user_id) AS BIGINT) AS min_value,
       CAST(max(user_id) AS BIGINT) AS max_value, CAST(count(*) - count(user_id) AS BIGINT) AS null_count,
       CASE WHEN min(user_id) IS NULL THEN 'bigint'
            WHEN min(user_id) > -128 AND max(user_id) < 127 THEN 'tinyint'
            WHEN min(user_id) > -32768 AND max(user_id) < 32767 THEN 'smallint'
            WHEN min(user_id) > -2147483648 AND max(user_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM actions
UNION ALL
SELECT 'actions' AS table_name, 'sku_id' AS column_name, CAST(min(sku_id) AS BIGINT) AS min_value,
       CAST(max(sku_id) AS BIGINT) AS max_value, CAST(count(*) - count(sku_id) AS BIGINT) AS null_count,
       CASE WHEN min(sku_id) IS NULL THEN 'bigint'
            WHEN min(sku_id) > -128 AND max(sku_id) < 127 THEN 'tinyint'
            WHEN min(sku_id) > -32768 AND max(sku_id) < 32767 THEN 'smallint'
            WHEN min(sku_id) > -2147483648 AND max(sku_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM actions
UNION ALL
SELECT 'actions' AS table_name, 'module_id' AS column_name, CAST(min(module_id) AS BIGINT) AS min_value,
       CAST(max(module_id) AS BIGINT) AS max_value, CAST(count(*) - count(module_id) AS BIGINT) AS null_count,
       CASE WHEN min(module_id) IS NULL THEN 'bigint'
            WHEN min(module_id) > -128 AND max(module_id) < 127 THEN 'tinyint'
            WHEN min(module_id) > -32768 AND max(module_id) < 32767 THEN 'smallint'
            WHEN min(module_id) > -2147483648 AND max(module_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM actions
UNION ALL
SELECT 'actions' AS table_name, 'type' AS column_name, CAST(min(type) AS BIGINT) AS min_value,
       CAST(max(type) AS BIGINT) AS max_value, CAST(count(*) - count(type) AS BIGINT) AS null_count,
       CASE WHEN min(type) IS NULL THEN 'int'
            WHEN min(type) > -128 AND max(type) < 127 THEN 'tinyint'
            WHEN min(type) > -32768 AND max(type) < 32767 THEN 'smallint'
            WHEN min(type) > -2147483648 AND max(type) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM actions
UNION ALL
SELECT 'products' AS table_name, 'sku_id' AS column_name, CAST(min(sku_id) AS BIGINT) AS min_value,
       CAST(max(sku_id) AS BIGINT) AS max_value, CAST(count(*) - count(sku_id) AS BIGINT) AS null_count,
       CASE WHEN min(sku_id) IS NULL THEN 'bigint'
            WHEN min(sku_id) > -128 AND max(sku_id) < 127 THEN 'tinyint'
            WHEN min(sku_id) > -32768 AND max(sku_id) < 32767 THEN 'smallint'
            WHEN min(sku_id) > -2147483648 AND max(sku_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand' AS column_name, CAST(min(brand) AS BIGINT) AS min_value,
       CAST(max(brand) AS BIGINT) AS max_value, CAST(count(*) - count(brand) AS BIGINT) AS null_count,
       CASE WHEN min(brand) IS NULL THEN 'bigint'
            WHEN min(brand) > -128 AND max(brand) < 127 THEN 'tinyint'
            WHEN min(brand) > -32768 AND max(brand) < 32767 THEN 'smallint'
            WHEN min(brand) > -2147483648 AND max(brand) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM products
UNION ALL
SELECT 'products' AS table_name, 'shop_id' AS column_name, CAST(min(shop_id) AS BIGINT) AS min_value,
       CAST(max(shop_id) AS BIGINT) AS max_value, CAST(count(*) - count(shop_id) AS BIGINT) AS null_count,
       CASE WHEN min(shop_id) IS NULL THEN 'bigint'
            WHEN min(shop_id) > -128 AND max(shop_id) < 127 THEN 'tinyint'
            WHEN min(shop_id) > -32768 AND max(shop_id) < 32767 THEN 'smallint'
            WHEN min(shop_id) > -2147483648 AND max(shop_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM products
UNION ALL
SELECT 'products' AS table_name, 'cate' AS column_name, CAST(min(cate) AS BIGINT) AS min_value,
       CAST(max(cate) AS BIGINT) AS max_value, CAST(count(*) - count(cate) AS BIGINT) AS null_count,
       CASE WHEN min(cate) IS NULL THEN 'bigint'
            WHEN min(cate) > -128 AND max(cate) < 127 THEN 'tinyint'
            WHEN min(cate) > -32768 AND max(cate) < 32767 THEN 'smallint'
            WHEN min(cate) > -2147483648 AND max(cate) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM products
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, CAST(min(user_id) AS BIGINT) AS min_value,
       CAST(max(user_id) AS BIGINT) AS max_value, CAST(count(*) - count(user_id) AS BIGINT) AS null_count,
       CASE WHEN min(user_id) IS NULL THEN 'bigint'
            WHEN min(user_id) > -128 AND max(user_id) < 127 THEN 'tinyint'
            WHEN min(user_id) > -32768 AND max(user_id) < 32767 THEN 'smallint'
            WHEN min(user_id) > -2147483648 AND max(user_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'age' AS column_name, CAST(min(age) AS BIGINT) AS min_value,
       CAST(max(age) AS BIGINT) AS max_value, CAST(count(*) - count(age) AS BIGINT) AS null_count,
       CASE WHEN min(age) IS NULL THEN 'int'
            WHEN min(age) > -128 AND max(age) < 127 THEN 'tinyint'
            WHEN min(age) > -32768 AND max(age) < 32767 THEN 'smallint'
            WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'sex' AS column_name, CAST(min(sex) AS BIGINT) AS min_value,
       CAST(max(sex) AS BIGINT) AS max_value, CAST(count(*) - count(sex) AS BIGINT) AS null_count,
       CASE WHEN min(sex) IS NULL THEN 'int'
            WHEN min(sex) > -128 AND max(sex) < 127 THEN 'tinyint'
            WHEN min(sex) > -32768 AND max(sex) < 32767 THEN 'smallint'
            WHEN min(sex) > -2147483648 AND max(sex) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'user_lv_cd' AS column_name, CAST(min(user_lv_cd) AS BIGINT) AS min_value,
       CAST(max(user_lv_cd) AS BIGINT) AS max_value, CAST(count(*) - count(user_lv_cd) AS BIGINT) AS null_count,
       CASE WHEN min(user_lv_cd) IS NULL THEN 'int'
            WHEN min(user_lv_cd) > -128 AND max(user_lv_cd) < 127 THEN 'tinyint'
            WHEN min(user_lv_cd) > -32768 AND max(user_lv_cd) < 32767 THEN 'smallint'
            WHEN min(user_lv_cd) > -2147483648 AND max(user_lv_cd) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'city_level' AS column_name, CAST(min(city_level) AS BIGINT) AS min_value,
       CAST(max(city_level) AS BIGINT) AS max_value, CAST(count(*) - count(city_level) AS BIGINT) AS null_count,
       CASE WHEN min(city_level) IS NULL THEN 'int'
            WHEN min(city_level) > -128 AND max(city_level) < 127 THEN 'tinyint'
            WHEN min(city_level) > -32768 AND max(city_level) < 32767 THEN 'smallint'
            WHEN min(city_level) > -2147483648 AND max(city_level) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'province' AS column_name, CAST(min(province) AS BIGINT) AS min_value,
       CAST(max(province) AS BIGINT) AS max_value, CAST(count(*) - count(province) AS BIGINT) AS null_count,
       CASE WHEN min(province) IS NULL THEN 'int'
            WHEN min(province) > -128 AND max(province) < 127 THEN 'tinyint'
            WHEN min(province) > -32768 AND max(province) < 32767 THEN 'smallint'
            WHEN min(province) > -2147483648 AND max(province) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'city' AS column_name, CAST(min(city) AS BIGINT) AS min_value,
       CAST(max(city) AS BIGINT) AS max_value, CAST(count(*) - count(city) AS BIGINT) AS null_count,
       CASE WHEN min(city) IS NULL THEN 'int'
            WHEN min(city) > -128 AND max(city) < 127 THEN 'tinyint'
            WHEN min(city) > -32768 AND max(city) < 32767 THEN 'smallint'
            WHEN min(city) > -2147483648 AND max(city) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'users' AS table_name, 'county' AS column_name, CAST(min(county) AS BIGINT) AS min_value,
       CAST(max(county) AS BIGINT) AS max_value, CAST(count(*) - count(county) AS BIGINT) AS null_count,
       CASE WHEN min(county) IS NULL THEN 'int'
            WHEN min(county) > -128 AND max(county) < 127 THEN 'tinyint'
            WHEN min(county) > -32768 AND max(county) < 32767 THEN 'smallint'
            WHEN min(county) > -2147483648 AND max(county) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM users
UNION ALL
SELECT 'comments' AS table_name, 'sku_id' AS column_name, CAST(min(sku_id) AS BIGINT) AS min_value,
       CAST(max(sku_id) AS BIGINT) AS max_value, CAST(count(*) - count(sku_id) AS BIGINT) AS null_count,
       CASE WHEN min(sku_id) IS NULL THEN 'bigint'
            WHEN min(sku_id) > -128 AND max(sku_id) < 127 THEN 'tinyint'
            WHEN min(sku_id) > -32768 AND max(sku_id) < 32767 THEN 'smallint'
            WHEN min(sku_id) > -2147483648 AND max(sku_id) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'comments' AS column_name, CAST(min(comments) AS BIGINT) AS min_value,
       CAST(max(comments) AS BIGINT) AS max_value, CAST(count(*) - count(comments) AS BIGINT) AS null_count,
       CASE WHEN min(comments) IS NULL THEN 'bigint'
            WHEN min(comments) > -128 AND max(comments) < 127 THEN 'tinyint'
            WHEN min(comments) > -32768 AND max(comments) < 32767 THEN 'smallint'
            WHEN min(comments) > -2147483648 AND max(comments) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'good_comments' AS column_name, CAST(min(good_comments) AS BIGINT) AS min_value,
       CAST(max(good_comments) AS BIGINT) AS max_value, CAST(count(*) - count(good_comments) AS BIGINT) AS null_count,
       CASE WHEN min(good_comments) IS NULL THEN 'bigint'
            WHEN min(good_comments) > -128 AND max(good_comments) < 127 THEN 'tinyint'
            WHEN min(good_comments) > -32768 AND max(good_comments) < 32767 THEN 'smallint'
            WHEN min(good_comments) > -2147483648 AND max(good_comments) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'bad_comments' AS column_name, CAST(min(bad_comments) AS BIGINT) AS min_value,
       CAST(max(bad_comments) AS BIGINT) AS max_value, CAST(count(*) - count(bad_comments) AS BIGINT) AS null_count,
       CASE WHEN min(bad_comments) IS NULL THEN 'bigint'
            WHEN min(bad_comments) > -128 AND max(bad_comments) < 127 THEN 'tinyint'
            WHEN min(bad_comments) > -32768 AND max(bad_comments) < 32767 THEN 'smallint'
            WHEN min(bad_comments) > -2147483648 AND max(bad_comments) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM comments
