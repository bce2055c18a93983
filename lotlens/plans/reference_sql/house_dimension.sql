-- house_dimension
SELECT program_id, house_id, house_name, is_client FROM house_list
