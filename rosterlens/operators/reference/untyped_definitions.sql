SELECT pd.definition_id, pd.portal_id, pd.property_name, pd.data_type_id,
       (SELECT count(*) FROM user_profile up WHERE up.definition_id = pd.definition_id) AS value_rows
FROM property_definitions pd
WHERE pd.data_type_id NOT IN (
  SELECT entry_id FROM lists WHERE lower(rtrim(list_name)) = 'datatype')
