SELECT definition_id, portal_id, property_name, data_type_id, visible, deleted,
       last_modified_on
FROM property_definitions
